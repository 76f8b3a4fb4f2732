-- Adds the weighted score to the enclosing statement's table pairs(name_a, name_b, ...).
WITH prepared AS (
    SELECT *, trim(regexp_replace(lower(name_a), '[^a-z0-9]+', ' ', 'g')) AS x,
           trim(regexp_replace(lower(name_b), '[^a-z0-9]+', ' ', 'g')) AS y
    FROM pairs
), ordered AS (
    SELECT *, if(length(x) <= length(y), x, y) AS s, length(s) AS m,
           if(length(x) <= length(y), y, x) AS t, length(t) AS n
    FROM prepared
    WHERE x <> '' AND y <> ''
), distances AS (
    SELECT *, levenshtein(s, t) AS plain,
           levenshtein(array_to_string(list_sort(string_split(s, ' ')), ' '),
                       array_to_string(list_sort(string_split(t, ' ')), ' ')) AS reordered,
           if(2 * n >= 3 * m,
              list_min([levenshtein(s, substr(t, i, m)) FOR i IN range(1, n - m + 2)]),
              m) AS stretch
    FROM ordered
)
SELECT *, greatest((200 * (n - plain) + n) // (2 * n), (190 * (n - reordered) + n) // (2 * n),
                   (180 * (m - stretch) + m) // (2 * m))::INT AS score
FROM distances
