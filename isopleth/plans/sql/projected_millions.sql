SELECT loc_id, variant, year, if(isnan(population_1jan), NULL, population_1jan) / 1000 AS millions
FROM projections
