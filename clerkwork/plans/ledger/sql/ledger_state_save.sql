WITH entries AS (
    SELECT ledger_id, entry_no, (entry_no - 1) // 1000 + 1 AS piece_no,
        array_to_string([
            if(starts_with(part, '\u'), lower(part), part)
            FOR part IN regexp_extract_all(to_json(txn_text)::VARCHAR, '\\u....|\\.|[^\\]+')], '') AS quoted,
        '{"id":' || txn_id || ',"text":' || quoted
            || ',"amount":' || regexp_replace(amount::VARCHAR, '\.00\z|0\z', '') || '}' AS entry
    FROM $ledger_replay
)
SELECT ledger_id, coalesce(piece_no, 1)::INT AS piece_no, count(entry) AS entries,
    concat('[', string_agg(entry, ',' ORDER BY entry_no), ']') AS state
FROM (SELECT DISTINCT ledger_id FROM ledger_events) LEFT JOIN entries USING (ledger_id)
GROUP BY 1, 2
