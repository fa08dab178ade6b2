SELECT year, season_no FROM c_seasons
