-- levenshtein counts bytes here, so each pair's letters are first renumbered into one-byte characters.
WITH people AS (
    SELECT customer_id, date_of_birth, string_split(first_name || ' ' || last_name, '') AS letters
    FROM ${cleaned_identities}
), pairs AS (
    SELECT
        a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.letters AS one, b.letters AS other,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM people a
    JOIN people b ON a.date_of_birth = b.date_of_birth AND a.customer_id < b.customer_id
)
SELECT customer_id_a, customer_id_b, levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
)::INT AS edit_distance
FROM pairs
WHERE one IS NOT NULL AND other IS NOT NULL AND edit_distance <= 2
