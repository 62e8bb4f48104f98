-- Each branch's own currency.
FROM (VALUES ('Santiago', 'CLP'), ('Lima', 'PEN'), ('Buenos Aires', 'ARS')) t(ciudad, moneda_ciudad)
