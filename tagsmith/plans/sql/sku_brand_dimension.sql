-- SKU -> product, the product's level-3 category and brand.
SELECT s.id AS skuid, p.id AS spuid, p.category3_id AS c3id, t.tm_name AS tname
FROM sku_info s
JOIN spu_info p ON s.spu_id = p.id
JOIN base_trademark t ON p.tm_id = t.id
