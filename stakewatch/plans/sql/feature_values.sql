-- One row per customer and model feature.
UNPIVOT {labelled_features}
ON COLUMNS(* EXCLUDE (customer_id, is_high_risk)) INTO NAME feature VALUE value
