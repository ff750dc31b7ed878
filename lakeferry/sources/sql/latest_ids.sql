-- The new id in each asset's last successful mapping line.
SELECT workspace_id, kind, old_id, arg_max(new_id, line_id) AS new_id FROM parsed_lines WHERE succeeded GROUP BY ALL
