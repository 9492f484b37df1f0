-- Promotions.
SELECT PromoID AS promo_id, Description AS promotion_description, DiscountRate AS discount_rate,
       StartDate AS start_date, EndDate AS end_date FROM promotions
