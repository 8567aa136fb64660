SELECT batch_id, COLUMNS('plu_code|_bags')::INT FROM {{converted_rows}}
