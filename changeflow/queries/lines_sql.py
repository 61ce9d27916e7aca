"""DuckDB reference SQL for the ``lines`` queries that need no JSON parsing."""

TABLE_ROUTING = r"""
SELECT file_name, line_count, is_routable, if(is_routable, file_name[43:-6], NULL) AS table_fqn,
       split_part(table_fqn, '.', 1) || '.' || split_part(table_fqn, '.', 2) || '__'
           || string_split(table_fqn, '.')[3] AS main_table,
       'log__' || main_table AS log_table
FROM (SELECT file_name, count(*) AS line_count,
             regexp_full_match(file_name, '\d{20}-\d{20}-[^.]+\.[^.]+\.[^.]+\.json') AS is_routable
      FROM change_lines GROUP BY file_name)
"""
