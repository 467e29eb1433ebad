"""Common given names in the languages of the corpus, by gender."""

from __future__ import annotations

FEMALE = {
    "en": "Anna Maria Emma Laura Julia Sarah Alice Helen Nina Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Lisa Nancy "
    "Betty Margaret Sandra Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy "
    "Angela Shirley Brenda Pamela Nicole Samantha Katherine Catherine Christine Debra Rachel Carolyn Janet Heather Diane Olivia Megan Hannah "
    "Victoria Charlotte Abigail Isabella Sophia Amelia Chloe Lucy Jane Kate Ellen Fiona Jacqueline Gloria Teresa Sara Ann Anne",
    "de": "Sophie Sabine Petra Monika Ursula Renate Karin Brigitte Ingrid Helga Andrea Claudia Susanne Birgit Gabriele Heike Silke Anja Katrin "
    "Kerstin Stefanie Katharina Johanna Lena Leonie Mia Hanna Greta Frieda Gisela Christa Elke Angelika Martina Ute Jutta Marion Antje Anke "
    "Franziska Annika Britta Ulrike Hannelore Erika Gerda Elisabeth Doris Nadine Tanja Melanie Sandra Jana Lea",
    "fr": "Claire Marie Camille Manon Léa Chloé Inès Jade Louise Juliette Margaux Mathilde Pauline Élise Hélène Isabelle Nathalie Sylvie "
    "Catherine Françoise Monique Jacqueline Valérie Sandrine Véronique Céline Aurélie Émilie Élodie Virginie Brigitte Martine Chantal "
    "Christiane Simone Denise Geneviève Amélie Noémie Agnès Corinne Delphine Florence Laurence Laetitia Caroline Anaïs Lucie Charlène Odile",
    "es": "Sofia Elena Lucia Carmen María Lucía Sofía Ana Isabel Laura Cristina Marta Pilar Teresa Raquel Beatriz Silvia Paula Rocío Alba "
    "Irene Inés Nuria Mónica Patricia Verónica Yolanda Montserrat Josefa Francisca Antonia Encarnación Manuela Juana Luisa Gabriela Daniela "
    "Valentina Camila Ximena Fernanda Alejandra Adriana Carolina Natalia Susana Lorena Andrea Begoña Amparo Concepción Esperanza Julia",
}
MALE = {
    "en": "John David Thomas Michael Peter Paul James Robert William Richard Joseph Charles Christopher Matthew Anthony Mark Donald Steven "
    "Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin "
    "Scott Brandon Benjamin Samuel Gregory Alexander Patrick Jack Dennis Jerry Tyler Aaron Henry Douglas Adam Nathan Zachary Kyle Walter Ethan "
    "Jeremy Harold Keith Roger Arthur Sean Oliver Harry Simon Philip Tom Ben Sam Mike Steve",
    "de": "Lucas Daniel Hans Martin Wolfgang Klaus Jürgen Dieter Manfred Uwe Günter Günther Horst Bernd Werner Helmut Frank Andreas Stefan "
    "Christian Markus Matthias Jens Jörg Sven Torsten Thorsten Ralf Rainer Holger Dirk Karl Heinz Gerhard Heinrich Friedrich Fritz Otto Lukas "
    "Felix Maximilian Jonas Leon Finn Paul Tobias Florian Sebastian Fabian Philipp Johannes Johann Georg Rolf Volker Norbert Axel Detlef Kai",
    "fr": "Carlos Pierre Louis Jean Michel Philippe Alain Patrick Nicolas Christophe Laurent Frédéric Stéphane Pascal Éric Olivier Julien "
    "Sébastien Guillaume Antoine François Jacques André Bernard Gérard Claude Christian Marcel Henri René Thierry Bruno Didier Gilles Serge "
    "Yves Mathieu Maxime Alexandre Hugo Lucas Théo Clément Baptiste Quentin Romain Vincent Benoît Étienne Rémi Jérôme Fabrice Xavier Arnaud",
    "es": "Miguel José Juan Antonio Francisco Manuel Javier Jesús Pedro Alejandro Rafael Fernando Luis Sergio Jorge Alberto Álvaro Pablo Diego "
    "Adrián Raúl Iván Enrique Ramón Vicente Andrés Joaquín Santiago Eduardo Víctor Roberto Jaime Ignacio Ricardo Salvador Emilio Julián Tomás "
    "Agustín Felipe Gonzalo Guillermo Mateo Martín Hugo Marcos Rubén Óscar Gabriel Ángel Carlos Jose Jesus",
}


def latin_names() -> tuple[list[str], list[str]]:
    """All female and all male names, each name once in all."""
    female = dict.fromkeys(" ".join(FEMALE.values()).split())
    return list(female), [name for name in dict.fromkeys(" ".join(MALE.values()).split()) if name not in female]
