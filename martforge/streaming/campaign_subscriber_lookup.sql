-- Distinct subscriptions with both members present.
SELECT DISTINCT client_id, restaurant_id FROM restaurant_subscribers
WHERE client_id IS NOT NULL AND restaurant_id IS NOT NULL
