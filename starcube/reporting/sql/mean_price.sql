-- The exact mean of `average_price` in a group, rounded half away from zero to six decimals.
(sign(sum(average_price))
 * ((abs(sum(average_price) * 2000000)::HUGEINT + count(average_price))
    // nullif(2 * count(average_price), 0)))::DECIMAL(20, 0) * 0.000001
