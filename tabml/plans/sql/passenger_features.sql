-- Passenger features: Age and Pclass as numbers, Sex and Embarked one-hot by value.
WITH port AS (
  SELECT Embarked FROM passengers WHERE Embarked IS NOT NULL
  GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1
), c AS (
  SELECT PassengerId, coalesce(Age, (SELECT avg(Age) FROM passengers)) AS Age, Pclass, Sex,
         coalesce(Embarked, (SELECT Embarked FROM port)) AS Embarked
  FROM passengers
), sexes AS (SELECT DISTINCT Sex AS v FROM c WHERE Sex IS NOT NULL),
ports AS (SELECT DISTINCT Embarked AS v FROM c WHERE Embarked IS NOT NULL)
SELECT PassengerId, 'Age' AS feature, CAST(Age AS DOUBLE) AS value FROM c
UNION ALL SELECT PassengerId, 'Pclass', CAST(Pclass AS DOUBLE) FROM c
UNION ALL SELECT PassengerId, 'Sex=' || v, CASE WHEN Sex = v THEN 1.0 ELSE 0.0 END FROM c, sexes
UNION ALL SELECT PassengerId, 'Embarked=' || v, CASE WHEN Embarked = v THEN 1.0 ELSE 0.0 END FROM c, ports
