-- Level-3 categories with existing level-2 and top parents.
SELECT c3.id, c3.name AS b3name, c2.name AS b2name, c1.name AS b1name
FROM base_category3 c3
JOIN base_category2 c2 ON c3.category2_id = c2.id
JOIN base_category1 c1 ON c2.category1_id = c1.id
