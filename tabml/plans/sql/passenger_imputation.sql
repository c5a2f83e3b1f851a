-- Passengers with missing age set to the mean age and missing port to the most frequent port.
WITH port AS (
  SELECT Embarked FROM passengers WHERE Embarked IS NOT NULL
  GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1
)
SELECT PassengerId, coalesce(Age, (SELECT avg(Age) FROM passengers)) AS Age, Pclass, Sex,
       coalesce(Embarked, (SELECT Embarked FROM port)) AS Embarked, Survived
FROM passengers
