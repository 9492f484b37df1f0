-- Stored customer segments.
WITH S AS (SELECT SegmentID AS segment_id, SegmentName AS segment_name FROM customer_segments)
SELECT * FROM S
