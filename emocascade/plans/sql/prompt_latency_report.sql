WITH received AS (SELECT session_id, received_at::DATE AS day, prompt_id, (epoch_us(received_at) - epoch_us(typed_at)) / 1e6 AS delay FROM prompts),
once AS (SELECT session_id, day, prompt_id, count(*) AS copies, any_value(delay) AS delay FROM received GROUP BY ALL)
SELECT session_id, day, count(*) AS n_prompts, sum(copies)::BIGINT AS n_deliveries, avg(delay) AS mean_delay_s, median(delay) AS median_delay_s, max(delay) AS max_delay_s FROM once GROUP BY ALL;
