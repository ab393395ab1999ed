-- Customer rows whose rank in scope column r_{{scope}} is {{rank}}.
SELECT customer_id, GEOID FROM ranked WHERE r_{{scope}} = {{rank}}
