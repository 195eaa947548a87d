-- Every surviving server with all that lead to it, their earliest opening date, and its level on 2024-01-31.
WITH RECURSIVE members AS (
    SELECT server_id AS survivor, server_id, opened_at::DATE AS opened FROM game_server WHERE merged_into IS NULL
    UNION ALL
    SELECT survivor, absorbed.server_id, opened_at::DATE
    FROM members JOIN game_server AS absorbed ON merged_into = members.server_id
)
SELECT survivor AS server_id, count(*) AS servers,
       min(opened) FILTER (members.server_id = survivor) AS old_opening_date, min(opened) AS opening_date,
       if(opening_date > DATE '2024-01-31', 1, 1 + (DATE '2024-01-31' - opening_date) // 7)::INT AS world_level
FROM members GROUP BY survivor
