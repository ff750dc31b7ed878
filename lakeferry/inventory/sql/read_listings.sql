-- One row per named item of a list answer.
SELECT listing_id, position, workspace_id, side, kind, scope_name, item, wrapped FROM listed_items
