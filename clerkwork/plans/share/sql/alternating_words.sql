SELECT word, count(*) AS occurrences,
    regexp_full_match(word, '[^aeiou]?([aeiou][^aeiou])*[aeiou]?') AS alternates
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\r\n]+')) AS word FROM documents)
GROUP BY word
