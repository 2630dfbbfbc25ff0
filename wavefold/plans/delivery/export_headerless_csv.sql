-- uses: export_cleaned_csv
SELECT * FROM export_cleaned_csv
