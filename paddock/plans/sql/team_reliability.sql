SELECT race_year, team, count(*) AS cars, count(position) AS classified, count(position) / count(*) AS classified_share FROM race_results GROUP BY race_year, team
