SELECT year(make_timestamp(max(epoch_s) * 1000000))::INTEGER AS latest_year,
    latest_year - 1 AS cutoff_year
FROM ratings
