-- uses: listener_profiles
SELECT * FROM listener_profiles
