WITH RECURSIVE links AS MATERIALIZED ({{_links}}),
affected(table_name, row_id, depth) USING KEY (table_name, row_id) AS (
    SELECT DISTINCT table_name, row_id, 0 FROM (
        SELECT table_name, row_id FROM ({{_null_cells}})
        UNION ALL SELECT table_name, row_id FROM links WHERE parent_loaded_at IS NULL
    )
    UNION ALL
    SELECT DISTINCT links.table_name, links.row_id, affected.depth + 1
    FROM affected JOIN links ON parent_table = affected.table_name AND parent_id = affected.row_id
    ANTI JOIN recurring.affected known ON known.table_name = links.table_name AND known.row_id = links.row_id
)
SELECT * FROM affected
