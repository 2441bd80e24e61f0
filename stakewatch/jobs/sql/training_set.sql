-- The model's features and the label, without the key.
SELECT * EXCLUDE (customer_id) FROM {labelled_features}
