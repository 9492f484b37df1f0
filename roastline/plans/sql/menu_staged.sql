-- Staged menu with typed price, cost and availability.
WITH M AS (
    SELECT MenuItemID AS menu_item_id, ItemName AS item_name, Category AS category,
           CAST(Price AS DECIMAL(18,2)) AS price, CAST(Cost AS DECIMAL(18,2)) AS cost,
           CASE WHEN Available = 1 THEN true WHEN Available = 0 THEN false END AS is_available
    FROM menu)
SELECT * FROM M
