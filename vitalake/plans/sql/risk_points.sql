SELECT * FROM (
    VALUES ('Moderate', 1), ('High', 2), ('Very High', 3), ('Critical', 3), ('Critical High', 3), ('Critical Low', 3)
) AS scale (level, points)
