-- uses: ranking_profile
SELECT * EXCLUDE (popularity) FROM ranking_profile
