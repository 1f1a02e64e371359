-- uses: custom_theme_recommend
SELECT * FROM custom_theme_recommend
