-- Order fact: unique order IDs only, with valid line counts.
{order_facts}
SELECT * FROM F
