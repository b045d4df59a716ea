WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
sites(site, folder, action) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
blocked_words AS (SELECT unnest(['adult', 'betting', 'casino', 'escort', 'poker', 'porn', 'spam', 'warez', 'xxx']) AS word),
fitting AS (
    SELECT page_id, site || folder AS rule, site || folder AS pattern, action
    FROM parts JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
    UNION ALL
    SELECT page_id, NULL, '*^' || word || '^*', 'block'
    FROM parts JOIN blocked_words ON list_contains(regexp_extract_all(host, '[a-z0-9]+'), word))
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict, pattern
FROM parts LEFT JOIN fitting USING (page_id)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY rule IS NULL, length(pattern) DESC, pattern DESC) = 1
