-- The facts and revenue credited to each file after the load.
SELECT source_file AS file_name, count(*) AS fact_rows, sum(price * quantity::BIGINT) AS revenue
FROM {{loaded_facts}}
GROUP BY source_file
