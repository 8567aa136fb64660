-- The fields of each record by header name. `texts` has the price, the eight volumes and the year,
-- and `numbers` their values where they are number text.
SELECT file_id, line_no, malformed,
       contents[list_position(header, '')] AS row_text,
       contents[list_position(header, 'Date')] AS sale_date,
       contents[list_position(header, 'type')] AS type_name,
       contents[list_position(header, 'region')] AS region_name,
       [contents[list_position(header, name)]
        FOR name IN ['AveragePrice', 'Total Volume', '4046', '4225', '4770', 'Total Bags',
                     'Small Bags', 'Large Bags', 'XLarge Bags', 'year']] AS texts,
       [CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?')
                  AND length(translate(t, '-.', '')) <= 15
             THEN try_cast(t AS DOUBLE) END
        FOR t IN texts] AS numbers,
       CASE WHEN regexp_full_match(row_text, '-?[0-9]{1,15}') THEN try_cast(row_text AS BIGINT) END
           AS row_no,
       CASE WHEN regexp_full_match(texts[10], '-?[0-9]{1,15}') THEN try_cast(texts[10] AS INT) END
           AS sale_year
FROM {{extract_records}}
