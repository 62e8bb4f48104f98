SELECT * FROM readable_records WHERE moneda_origen = 'PEN'
