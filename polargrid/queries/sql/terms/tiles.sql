SELECT DISTINCT ON (store_id, moment, tile_y, tile_x) * FROM grid_tiles
