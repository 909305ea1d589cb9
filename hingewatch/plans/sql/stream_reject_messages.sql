-- uses: stream_decoded
SELECT topic, msg_partition AS "partition", msg_offset AS "offset", value, reason
FROM stream_decoded WHERE reason IS NOT NULL
