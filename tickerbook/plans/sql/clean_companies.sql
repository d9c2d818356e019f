-- Cleaned constituents, compact spelling.
SELECT ticker, company_name, sector, sub_industry, headquarters, date_added, cik, founded_year FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date_added ORDER BY company_name ASC NULLS LAST, sector ASC NULLS LAST,
        sub_industry ASC NULLS LAST, headquarters ASC NULLS LAST, cik ASC NULLS LAST, founded_year ASC NULLS LAST) AS rn
    FROM (
        SELECT nullif(regexp_replace(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([^.]*)\.', '\1'), '') AS ticker, regexp_replace(security, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS company_name, regexp_replace(gics_sector, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS sector,
            regexp_replace(gics_sub_industry, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS sub_industry, regexp_replace(headquarters_location, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS headquarters,
            regexp_replace(date_added, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS date_added, regexp_replace(cik, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS cik,
            CAST(nullif(regexp_extract(' ' || regexp_replace(founded, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') || ' ', '[^0-9]([0-9]{4})[^0-9]', 1), '') AS INTEGER) AS founded_year
        FROM index_companies
    ) WHERE ticker IS NOT NULL
) WHERE rn = 1
