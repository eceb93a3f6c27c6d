SELECT race_year, team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points, CAST(sum(calculated_points) AS DOUBLE) / count(*) AS avg_points FROM calculated_race_results WHERE team_name IN (SELECT team_name FROM (SELECT team_name, rank() OVER (ORDER BY avg_points DESC) AS r FROM dominance_teams) WHERE r <= 5) GROUP BY race_year, team_name ORDER BY race_year, avg_points DESC
