-- Mapping lines with at least two commas.
SELECT line_id, workspace_id, kind, string_split(line_text, ',') AS parts, parts[1] AS old_id, parts[2] AS new_id,
       array_to_string(parts[3:], ',') AS asset_name, new_id NOT IN ('', '?') AS succeeded
FROM mapping_lines WHERE line_text LIKE '%,%,%'
