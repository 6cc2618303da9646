-- The weekdays between each pair of order date and ship date that occurs, counted one by one.
SELECT
    order_date,
    ship_date,
    len([
        step FOR step IN range(ship_date - order_date + 1)
        IF isodow(order_date + step::INTEGER) <= 5
    ])::INTEGER AS lead_time_in_business_days
FROM (SELECT DISTINCT order_date, ship_date FROM typed_headers WHERE is_valid)
