-- uses: stream_decoded
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS written,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM stream_decoded GROUP BY topic
