"""End-to-end jobs over a folder of landed input tables.

Every public function here takes ``(spark, base_dir)`` (plus keyword
parameters with defaults) and returns a lazy DataFrame; nothing is collected.
``write_*`` helpers persist results where the job's output is a table.
"""
