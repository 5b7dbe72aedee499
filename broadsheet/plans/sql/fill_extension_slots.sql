WITH usable AS (
    SELECT * FROM client_fact WHERE fact_name <> '' AND fact_value <> ''
), attributes AS (
    SELECT * FROM usable WHERE fact_kind = 'extend' AND length(fact_name) <= 30 AND length(fact_value) <= 30
    QUALIFY row_number() OVER (
        PARTITION BY client_id, fact_name ORDER BY recorded_at DESC NULLS LAST, fact_value DESC) = 1
), lists AS (
    SELECT client_id, list(fact_name ORDER BY fact_name) AS names, list(fact_value ORDER BY fact_name) AS texts
    FROM attributes GROUP BY client_id
), tags AS (
    SELECT * FROM usable WHERE fact_kind = 'tag' AND length(fact_name) <= 10 AND length(fact_value) <= 300
    QUALIFY row_number() OVER (
        PARTITION BY client_id ORDER BY recorded_at DESC NULLS LAST, fact_name DESC, fact_value DESC) = 1
)
SELECT client_id,
       names[1] AS extend_key_1, names[2] AS extend_key_2, names[3] AS extend_key_3,
       names[4] AS extend_key_4, names[5] AS extend_key_5, names[6] AS extend_key_6,
       texts[1] AS extend_value_1, texts[2] AS extend_value_2, texts[3] AS extend_value_3,
       texts[4] AS extend_value_4, texts[5] AS extend_value_5, texts[6] AS extend_value_6,
       greatest(len(names) - 6, 0) AS unplaced, fact_name AS elasticsearch_tag, fact_value AS elasticsearch_tag_name
FROM counter_client LEFT JOIN lists USING (client_id) LEFT JOIN tags USING (client_id)
