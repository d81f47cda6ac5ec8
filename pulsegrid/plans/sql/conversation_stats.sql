SELECT conv_id, count(*) AS rows, count(*) FILTER (WHERE lower(role) = 'user') AS user_rows,
       count(*) FILTER (WHERE lower(role) = 'assistant') AS assistant_rows, max(turn) AS max_turn,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       sum(length(coalesce(text, '')))::BIGINT AS total_chars,
       lower(arg_max(role, (turn, sent_at, text))) = 'user' AS ends_with_user
FROM (SELECT DISTINCT * FROM chat_turns) GROUP BY conv_id
