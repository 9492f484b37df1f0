-- Category revenue share under each weather.
{order_facts},
M AS (
    SELECT MenuItemID AS menu_item_id, ItemName AS item_name, Category AS category,
           CAST(Price AS DECIMAL(18,2)) AS price, CAST(Cost AS DECIMAL(18,2)) AS cost,
           CASE WHEN Available = 1 THEN true WHEN Available = 0 THEN false END AS is_available
    FROM menu),
W AS (
    SELECT LocationID AS location_id, FactDate AS fact_date, Weather AS weather, HiTemp AS high_temp,
           LoTemp AS low_temp, LocalEvent AS local_event
    FROM external_factors),
R AS (
    SELECT w.weather, m.category, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS revenue
    FROM F f JOIN W w ON w.fact_date = f.order_date AND w.location_id = f.store_location_id
    JOIN L l ON l.order_id = f.order_id JOIN M m ON m.menu_item_id = l.menu_item_id GROUP BY 1, 2)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY weather) <> 0
               THEN revenue / sum(revenue) OVER (PARTITION BY weather) END AS category_share FROM R
