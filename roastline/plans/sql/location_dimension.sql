-- Stores.
SELECT LocationID AS location_id, Address AS address, City AS city, ManagerName AS manager_name FROM store_locations
