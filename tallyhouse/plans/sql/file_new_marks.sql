-- uses: file_marks
FROM file_marks
