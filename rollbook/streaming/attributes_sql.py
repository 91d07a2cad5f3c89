"""DuckDB reference SQL for the final result of ``rollbook.streaming.attributes``."""

STREAM_DUPLICATE_AUDIT = """
SELECT person_id, attribute_id, count(*) AS att_count, min(custom_id) AS first_id,
       count(DISTINCT value) > 1 AS conflicting
FROM attribute_value JOIN attribute_def USING (attribute_id)
WHERE attribute_group = 'attendance' AND person_id IS NOT NULL
GROUP BY person_id, attribute_id HAVING att_count > 1"""
