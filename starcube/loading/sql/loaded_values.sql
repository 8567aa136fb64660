-- What the facts of a star hold, ids aside, after the staged rows are loaded into an empty one.
SELECT * EXCLUDE (batch_id) FROM {{typed_rows}}
