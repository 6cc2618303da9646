-- Typed product rows and changes with the color and the category filled.
WITH listed (category, subcategories) AS (
    VALUES
        ('Clothing', ['Gloves', 'Shorts', 'Socks', 'Tights', 'Vests']),
        ('Accessories', ['Locks', 'Lights', 'Headsets', 'Helmets', 'Pedals', 'Pumps']),
        ('Components', ['Wheels', 'Saddles'])
)
SELECT p.* REPLACE (
    coalesce(p.color, 'N/A') AS color,
    coalesce(
        p.product_category_name,
        listed.category,
        if(contains(p.product_sub_category_name, 'Frames'), 'Components', 'Others')
    ) AS product_category_name
)
FROM typed_products p
LEFT JOIN listed ON list_contains(listed.subcategories, p.product_sub_category_name)
