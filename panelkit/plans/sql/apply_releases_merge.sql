SELECT * FROM merged_cells
