-- uses: matrix_cells
SELECT feature AS subject, class_name, value FROM matrix_cells
