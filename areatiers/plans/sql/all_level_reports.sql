-- Every base row with its level's counts (zeros when none).
SELECT b.level, b.GEOID, b.StateName, b.Population, b.Households, b.MedianIncome, b.PovertyRate,
  CAST(coalesce(c.TotalCustomers, 0) AS BIGINT) AS TotalCustomers,
  CAST(coalesce(c.BronzeCustomers, 0) AS BIGINT) AS BronzeCustomers,
  CAST(coalesce(c.SilverCustomers, 0) AS BIGINT) AS SilverCustomers,
  CAST(coalesce(c.GoldCustomers, 0) AS BIGINT) AS GoldCustomers,
  CAST(coalesce(c.BronzeCustomersC, 0) AS BIGINT) AS BronzeCustomersC,
  CAST(coalesce(c.SilverCustomersC, 0) AS BIGINT) AS SilverCustomersC,
  CAST(coalesce(c.GoldCustomersC, 0) AS BIGINT) AS GoldCustomersC,
  CAST(coalesce(c.BronzeCustomersB, 0) AS BIGINT) AS BronzeCustomersB,
  CAST(coalesce(c.SilverCustomersB, 0) AS BIGINT) AS SilverCustomersB,
  CAST(coalesce(c.GoldCustomersB, 0) AS BIGINT) AS GoldCustomersB,
  CAST(coalesce(c.BronzeCustomersA, 0) AS BIGINT) AS BronzeCustomersA,
  CAST(coalesce(c.SilverCustomersA, 0) AS BIGINT) AS SilverCustomersA,
  CAST(coalesce(c.GoldCustomersA, 0) AS BIGINT) AS GoldCustomersA
FROM area_baselines b JOIN levels l ON l.level = b.level
LEFT JOIN level_counts c ON c.level = b.level AND c.area = b.GEOID
