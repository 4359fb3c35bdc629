WITH delays AS (
    SELECT received_at::DATE AS day,
           (epoch_us(received_at) - epoch_us(event_time)) / 1000000 AS delay,
           EXISTS (
               SELECT 1 FROM ride_events AS other
               WHERE other.taxi_id = this.taxi_id
                 AND other.received_at < this.received_at AND other.event_time > this.event_time
           ) AS overtaken
    FROM ride_events AS this WHERE event_time IS NOT NULL
)
SELECT day, count(*) AS nb_events,
       min(delay) FILTER (covered >= 0.5) AS median_delay_s,
       min(delay) FILTER (covered >= 0.99) AS p99_delay_s,
       max(delay) AS max_delay_s,
       count(*) FILTER (overtaken) AS nb_out_of_order
FROM (SELECT *, cume_dist() OVER (PARTITION BY day ORDER BY delay) AS covered FROM delays)
GROUP BY day
