-- Menu dimension with the seasonal flag.
SELECT MenuItemID AS menu_item_id, ItemName AS item_name, Category AS category,
       coalesce(ItemName IN ('Frosted Pear Latte', 'Winter Spice Mocha', 'Pumpkin Crumble Latte',
           'Cranberry Bliss Bar', 'Gingersnap Cookie', 'Peppered Cocoa', 'Harvest Apple Cider',
           'Candied Yam Muffin', 'Snowfall Chai', 'Maple Ember Latte', 'Toasted Fig Latte',
           'Smoked Vanilla Latte'), false) AS is_seasonal
FROM menu
