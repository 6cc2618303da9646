SELECT * FROM merge_product_changes
