-- uses: version_grades
SELECT * FROM version_grades
