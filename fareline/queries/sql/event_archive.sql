SELECT topic, partition_no, msg_offset, year(received_at)::INT AS year,
       month(received_at)::INT AS month, dayofmonth(received_at)::INT AS day, payload
FROM ride_messages
