-- Daily weather per store.
WITH W AS (
    SELECT LocationID AS location_id, FactDate AS fact_date, Weather AS weather, HiTemp AS high_temp,
           LoTemp AS low_temp, LocalEvent AS local_event
    FROM external_factors)
SELECT * FROM W
