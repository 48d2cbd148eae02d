"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

# The metrics and base rules of ``queries.judge_quality``, without the model-based filter decision.
QUALITY_MEASURES = r"""
with texts as (
    select doc_id, coalesce(text, '') as body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) as lines
    from documents
), tokens as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts
), windows as (
    select doc_id, place, word || ' ' || lead(word) over onward || ' ' || lead(word, 2) over onward as trigram
    from tokens
    window onward as (partition by doc_id order by place)
), repeated as (
    select doc_id, place from windows where trigram is not null qualify count(*) over (partition by doc_id, trigram) > 1
), covered as (
    select doc_id, count(distinct place + step) as repeats from repeated, range(3) as steps(step) group by doc_id
)
select doc_id, len(words) as n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) as n_symbols,
       len(lines) - len(list_distinct(lines)) as n_dup_lines,
       coalesce(repeats, 0) as n_repeat_words,
       n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from texts left join covered using (doc_id)
"""

# The records returned by ``archive_pages``. Every ten hex digits of the SHA-1 convert to eight base32 characters.
ARCHIVED_RECORDS = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha1(coalesce(html, '')) as hex,
           min(page_id) over (partition by coalesce(html, '')) as first_id
    from pages
)
select page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + ((('0x' || substr(hex, i // 8 * 10 + 1, 10))::bigint >> (35 - 5 * (i % 8))) & 31), 1)),
           '') as payload_digest,
       if(page_id = first_id, 'response', 'revisit') as record_type,
       nullif(first_id, page_id) as refers_to
from payloads
"""

# The ranking returned by ``search_benchmark``.
RANKED_DOCUMENTS = r"""
with texts as (
    select false as is_item, doc_id as id, text from documents union all select true, item_id, text from benchmark
), terms as (
    select is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from texts
), postings as (
    select id as doc_id, term, count(*) as tf, sum(tf) over (partition by id) as n,
           count(*) over (partition by term) as df
    from terms where not is_item group by id, term
), corpus as (
    select count(distinct doc_id) as docs, sum(tf) as total from postings
), scores as (
    select id as item_id, doc_id, sum(
        floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::bigint
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * docs // total))))::bigint as score
    from (select distinct id, term from terms where is_item) join postings using (term), corpus
    group by all
)
select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
from scores where score > 0 qualify rank <= 50
"""
