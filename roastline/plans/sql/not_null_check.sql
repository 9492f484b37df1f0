-- Order fact rows without a customer.
{order_facts}
SELECT * FROM F WHERE customer_id IS NULL
