WITH docs AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM ${document_words}),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS phrase
    FROM docs),
repeats AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) shifts(shift)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(list_filter(words, lambda word: regexp_full_match(word, '[^a-z]*[A-Z][^a-z]*'))) AS n_capital_words,
           len(list_filter(words, lambda word: regexp_matches(word, '\pL'))) AS n_letter_words
    FROM docs LEFT JOIN repeats USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND n_dup_lines <= 0.6 * n_lines AND n_symbols <= 0.2 * n_words
           AND n_capital_words <= 0.5 * n_words AND n_letter_words >= 0.7 * n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM measured
