SELECT team_name, total_races, total_points, avg_points FROM dominance_teams ORDER BY avg_points DESC
