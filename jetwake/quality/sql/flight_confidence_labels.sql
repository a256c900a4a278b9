SELECT icao24, firstseen, lastseen, calidad_origen, calidad_destino FROM flights
