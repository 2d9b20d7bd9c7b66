-- The text $1 as decimal(10,2).
({{parts/decimal_digits: $1; 10; 2}}::DECIMAL(10, 0) * 0.01)::DECIMAL(10, 2)
