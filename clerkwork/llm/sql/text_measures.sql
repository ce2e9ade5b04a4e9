with texts as (
    select doc_id, coalesce(text, '') as body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) as lines
    from documents),
placed as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts),
windows as (
    select doc_id, place,
           list(word) over (partition by doc_id order by place rows between current row and 7 following) as eight
    from placed),
repeated as (select doc_id, place from windows where len(eight) = 8 qualify count(*) over (partition by doc_id, eight) > 1),
covered as (select doc_id, count(distinct place + step) as n from repeated, range(8) steps(step) group by doc_id)
select doc_id,
       len(words) as n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
       len(lines) - len(list_distinct(lines)) as n_dup_lines,
       coalesce(n, 0) as n_repeat_words,
       n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed
from texts left join covered using (doc_id)
